"""Jobs that read source tables and publish new table versions to ``output_dir``.

Each job starts from the last version published there, so it is safe to resume or rerun. Without an
``output_dir``, it does a dry run into a new directory under the shared one. Invalid records are
published alongside the result in a ``rejected_*`` table, with the rejection reason.
"""
