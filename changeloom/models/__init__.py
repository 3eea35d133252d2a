"""Small statistical models of the loader's behaviour, fitted with Spark aggregates."""
