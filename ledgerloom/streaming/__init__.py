"""Tables updated incrementally from files in a landing directory.

Each call processes the files that arrived since the last call, in one or more micro-batches, and
returns the current result; call it again with the same ``output_dir`` to resume. Corrections can
arrive arbitrarily late, so there are no watermarks. Results are independent of arrival order, batch
boundaries and restarts.
"""
