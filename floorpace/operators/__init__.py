"""DataFrame -> DataFrame operators of the productivity engine."""
