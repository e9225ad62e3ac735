"""Table operators Spark lacks as single calls: dense ids, first row per key, bounded lookups."""

from tallyloom.operators.dense_ids import dense_ids, id_map, id_maps, ordinals
from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.operators.first_per_key import first_per_key

__all__ = ["bounded_broadcast", "dense_ids", "first_per_key", "id_map", "id_maps", "ordinals"]
