"""DataFrame -> DataFrame operators: staging, history, mart, reports, alerts, quality, ticks."""
