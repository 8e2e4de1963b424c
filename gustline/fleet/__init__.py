"""Fleet performance metrics: summaries, wind, energy and availability."""
