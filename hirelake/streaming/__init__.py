"""Structured Streaming versions of the landing counts, the latest-posting
state and role demand. Each runs to completion over what has arrived
(``availableNow``), keeps its state in a checkpoint folder, and writes its
result through ``foreachBatch`` so a replayed micro-batch overwrites rather than
adds: a restart from the checkpoint neither loses nor doubles anything."""
