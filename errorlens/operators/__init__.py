"""DataFrame operators: joins, quantiles, ranks, outliers, location flags,
statistics, splitting, scaling, clustering, regression and metrics."""
