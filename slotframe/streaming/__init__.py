"""Structured Streaming versions of the incremental jobs. Each job reads its source as
a stream, keeps its state in the checkpoint folder (so a restart resumes from the last
committed batch), writes through an exactly-once sink, and its final result is read
back from that sink."""
