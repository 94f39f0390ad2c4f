"""Structured Streaming jobs that keep stored tables current as inputs arrive.

Every job uses ``foreachBatch``: the micro-batch is stored under its epoch
id (a replayed epoch overwrites its own folder, so replays are
idempotent), and only the parts of the output that the batch affects are
recomputed and replaced.  Progress is kept in the stream's checkpoint, so
a stopped job resumes where it left off.
"""
