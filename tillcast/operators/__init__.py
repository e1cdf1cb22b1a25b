"""DataFrame-to-DataFrame operators, independent of storage locations.

Data may be heavily skewed towards one merchant or one set of duplicate raw rows, so work at those
grains is aggregated before the shuffle. Per-shop windows run only on data already at daily grain,
where the length of the history bounds the partition size.
"""
