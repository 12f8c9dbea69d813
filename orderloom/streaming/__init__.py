"""Tables maintained by Structured Streaming.

Rows may arrive in any order and in any micro-batch, and late data is never dropped. Once a stream has
caught up, its table matches the batch jobs' output for the same input.
"""
