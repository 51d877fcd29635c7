"""voltgrid: Spark jobs that relate weather, network outages, prices and demand
across the regions of an electricity market."""

__version__ = "0.1.0"
