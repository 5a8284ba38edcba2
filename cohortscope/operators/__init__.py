"""DataFrame operators: dimension joins, ranking, panels, seasonal decomposition, per-series
dynamics models, regressions with robust errors, difference-in-differences and data quality."""
