"""Streaming jobs that incrementally update the lake's tables as files arrive.

Late rows are not dropped, and any row may be delivered twice. For bars, a state store would therefore grow
into a second copy of the data. The large streams keep their state in tables instead: each micro-batch is
reduced and stored, and only the affected results are recomputed, using the same operators as the
batch jobs. Silence detection needs little state but must fire without new input, so it uses Spark's state
store and timers. All writes are upserts, so replaying a batch is idempotent.
"""
