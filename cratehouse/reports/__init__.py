"""The management reports.

Each report is a function of a ``Star``. Its ``run_`` twin takes a session and a folder that holds
either staged tables or a loaded warehouse. Totals include unknown members; rankings leave them out.
"""
