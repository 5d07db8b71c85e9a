"""Report operators: pure ``DataFrame -> DataFrame`` functions.

Each operator takes typed tables produced by :mod:`quire.sources` and
explicit parameters, and returns a lazy DataFrame; nothing here reads the
clock, the network or collects fact rows to the driver.
"""
