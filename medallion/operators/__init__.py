"""DataFrame -> DataFrame operators of the order lakehouse. None of them writes."""
