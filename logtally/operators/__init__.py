"""DataFrame -> DataFrame operators used by the jobs in ``logtally.plans``
and ``logtally.streaming``. They work on batch and streaming DataFrames alike
unless noted."""
