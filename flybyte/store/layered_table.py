"""Merge-on-read keyed tables for batches that can update any key. Upserts append, and reads deduplicate.

Reads avoid shuffling the whole base. Only base rows whose key may appear in a delta layer are shuffled with
the layers. They are selected by a broadcast join if the layer keys are small enough, or else by a Bloom filter.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flybyte.dates import ALL_DATES, DateRange
from flybyte.operators import bloom
from flybyte.operators.keyed import ROW_OVERHEAD_BYTES
from flybyte.store.keyed_table import (
    Batch,
    Index,
    KeyedTable,
    new_folder_name,
    get_index_parts,
)

log = logging.getLogger(__name__)

# At this many delta layers, an upsert compacts the smaller half of them into the layer it writes.
MAX_LAYERS = 32


class LayeredTable(KeyedTable):
    """A table stored as a base plus one delta layer per batch. The index tracks each layer's key broadcast size."""

    def compact(self) -> int:
        """Merge all layers into a new base, dropping tombstones, and return the number of layers merged."""
        index = self._indexes.last_entry()
        n_layers = len(index["parts"]) - 1 if index else 0
        if n_layers:
            self._commit(
                {self._write(self._living(self._stored(index, ALL_DATES)), index): 0},
                index,
            )
        return n_layers

    def _create(self, rows: DataFrame) -> None:
        self._commit({self._write(rows, None): 0}, None)

    def _stored(self, index: Index, dates: DateRange) -> DataFrame:
        base_name, *layer_names = index["parts"]
        base_df = self._scan([base_name])
        key_bytes = sum(index["parts"].values())
        if not layer_names:
            return base_df
        delta_df = self._scan(layer_names)
        if key_bytes > self._broadcast_limit:
            keys = self._bloom_filter(delta_df, key_bytes)
            return keys.failing(base_df).unionByName(
                self._winners(keys.passing(base_df).unionByName(delta_df))
            )
        key_cols = list(self.spec.key)
        keys = broadcast(delta_df.select(*self.spec.key))
        # Without precedence columns, layers always override the base, so matching base rows can be skipped.
        candidates_df = (
            base_df.join(keys, key_cols, "left_semi").unionByName(delta_df)
            if self.spec.precedence
            else delta_df
        )
        return base_df.join(keys, key_cols, "left_anti").unionByName(
            self._winners(candidates_df)
        )

    def _merge(self, index: Index, batch: Batch) -> None:
        incoming_df = self._stamped(batch.rows, index)
        key_bytes = batch.key_bytes
        if index is None:
            self._create(self._winners(self._unwritten_rows().unionByName(incoming_df)))
            return
        parts = dict(get_index_parts(index))
        if needs_compaction := len(parts) > MAX_LAYERS:
            smallest_layers = sorted(list(parts)[1:], key=parts.get)[: MAX_LAYERS // 2]
            incoming_df = incoming_df.unionByName(self._scan(smallest_layers))
            key_bytes += sum(parts.pop(name) for name in smallest_layers)
        parts[self._write(self._winners(incoming_df), index)] = key_bytes
        self._commit(parts, index)
        if needs_compaction and self.spec.tombstone:
            self.compact()
        elif sum(parts.values()) > bloom.CAPACITY * ROW_OVERHEAD_BYTES:
            log.warning(
                "%s: the layers have outgrown the key filter; compact the table",
                self.spec.name,
            )

    def _write(self, rows: DataFrame, index: Index) -> str:
        """Write `rows` to a new, uncommitted directory and return its name."""
        name = new_folder_name(index)
        rows.write.parquet((self._folder / name).path)
        return name
