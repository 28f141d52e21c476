"""deskline: Spark jobs for a support desk of household energy devices.

The package turns the desk's tables (tickets, their history, field agents, a
carbon-credit ledger, notifications, staff accounts) and its raw API request log
into reports and new table snapshots.  Everything is a DataFrame-in,
DataFrame-out function so that Catalyst plans the work and the same code runs on
a laptop or on a large cluster.

Layout:

* ``sources``   - declared schemas, typed table reads, the request-log reader,
                  snapshot writers and the file-tree reader.
* ``functions`` - column expressions shared by operators (truthiness of JSON
                  values, search patterns, serial prefixes, UTC calendar parts).
* ``operators`` - the desk's operations as DataFrame transforms.
* ``plans``     - ready-to-run jobs and reports over a folder of tables.
* ``streaming`` - Structured Streaming twins of the batch jobs.
"""

__version__ = "0.1.0"
