"""Structured Streaming jobs: continuous peak rates and summaries, running word counts and counters.

Jobs whose late-data rule is defined per record (a watermark that moves
with every arrival) run their logic in ``foreachBatch``: each micro-batch
carries the watermark and the open windows' partial aggregates forward in
small versioned tables next to the stream's checkpoint. Outputs and state
are written under the batch id, so a batch replayed after a failure
rewrites exactly the same folders and the final result does not depend on
where batches were cut.
"""
