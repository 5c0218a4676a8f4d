"""DataFrame operators: failures, fits, scoring, alerts, curves, checks, scans."""
