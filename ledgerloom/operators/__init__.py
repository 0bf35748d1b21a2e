"""DataFrame transformations shared by reports and jobs.

They assume heavy skew (one key may hold a third of all rows) and never send a hot key to one task.
"""
