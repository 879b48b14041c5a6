"""DataFrame -> DataFrame operators of scoring, reports, forecast and imaging."""
