"""Structured Streaming jobs that keep rating tables current as data lands.

Each job reads a landing folder as a file stream, keeps per-key state in the
streaming state store, and writes every micro-batch through ``foreachBatch``
into its own ``batch_id=N`` folder. A restarted batch overwrites its folder,
so replays after a failure neither lose nor repeat rows; readers resolve the
current value of each key from the latest batch that touched it.

State is kept on the executors' disks by Spark's RocksDB store, unless the session names
another one (``spark.sql.streaming.stateStore.providerClass``).
"""
