"""Structured Streaming versions of the batch models, updated incrementally as files arrive.

Loans and census revisions can arrive years late and must still be included, so no watermark is used.
State is persisted in warehouse tables, which each micro-batch updates idempotently so that it
can be replayed safely.
"""
