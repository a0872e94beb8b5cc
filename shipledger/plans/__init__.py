"""The bronze, silver and gold layers, and the jobs that load, refresh and repair them."""
