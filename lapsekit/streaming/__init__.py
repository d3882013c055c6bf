"""Incremental jobs: order streams and batch merges that keep keyed tables current.

Each micro-batch appends only never-seen orders to a de-duplicated order log
partitioned by a bucket (order day or customer hash), then recomputes just the touched
buckets of its result table and replaces them with dynamic partition overwrite. A batch
replayed after a failure finds its orders already logged and rewrites the same buckets
with the same values, so restarts neither lose nor double count orders.
"""
