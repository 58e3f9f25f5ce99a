"""DataFrame operators and fitted state, each a composition of Spark built-ins."""
