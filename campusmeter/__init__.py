"""Usage accounting on Spark for a university's research cloud, storage service and clusters."""

__version__ = "0.1.0"
