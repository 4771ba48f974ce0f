"""Jobs that update, repair, query and analyse the daily stores.

A job that updates a store never modifies its input table. The first run copies the table into a
store under the output folder, and later runs with the same folder continue from that store.
"""
