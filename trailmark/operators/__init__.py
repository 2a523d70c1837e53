"""DataFrame -> DataFrame operators of the warehouse and the funnel analysis."""
