"""Reports, checks and analyses. Each takes a session and a source of tables, and changes none.

Unless a function says otherwise, *spend* is the posted transactions with a positive amount that
have an owner. Currencies are added together as they are, and text is compared exactly.
"""
