"""Business metrics, each defined once as a function of the marts and a ``Cut``."""
