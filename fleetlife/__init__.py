"""Fleet reliability and predictive maintenance on Spark: Weibull lifetime
models, health scoring, alerts and reliability curves over engine telemetry.
"""
