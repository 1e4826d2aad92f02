"""Reports over raw traces, messages and the search index, implemented as DataFrame transformations."""
