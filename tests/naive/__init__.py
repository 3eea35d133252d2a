"""Brute-force reference implementations of the plans, in plain Python and sharing no code with the library.

Each public function of ``loading``, ``logs`` and ``runs`` takes a ``Dataset`` and
returns the expected rows for the plan of the same name.
"""
