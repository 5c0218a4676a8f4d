"""Column expressions: Weibull formulas, special functions, telemetry JSON."""
