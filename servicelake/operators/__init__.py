"""DataFrame -> DataFrame operators used by the warehouse plans.

* ``relational``  -- filters, star/lookup/point-in-time joins, period joins,
  outer compares, grouped medians and ratios, ordered pages.
* ``versions``    -- batch order and the newest version per key.
* ``numbering``   -- distributed 1..n surrogate keys in a total order.
* ``incremental`` -- high-water marks, change filters and keyed upserts.
* ``history``     -- type-2 histories (timestamp and check strategies).
* ``quality``     -- data checks and the quality report.
* ``repeats``     -- the short-window repeat rule, computed skew-safely.
* ``graph``       -- connected components over parent links.
"""
