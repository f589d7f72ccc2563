"""Composed jobs over the warehouse, and the same jobs run over a folder of input tables."""
