"""floorpace: warehouse labour-productivity analytics on Spark.

Pallet scans from the warehouse management system (WMS) and a hand-written
shift log are turned into moves per effective hour for every active worker
and day, then into snapshots, trends, bonus rankings and data-quality reports.
Everything is expressed as DataFrame transformations so that Catalyst plans
the work and it scales out with the cluster.
"""

from floorpace.settings import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
