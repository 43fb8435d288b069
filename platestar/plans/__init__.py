"""Plans over a star or the raw feed: the load, report views, measures, report datasets, publishing."""
