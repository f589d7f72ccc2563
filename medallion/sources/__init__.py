"""Where rows come from and go to: the warehouse tables, landing files and generated orders."""
