"""Market analytics on the source lines and the stored zone table.

The topic modules contain DataFrame transformations. ``jobs`` runs each of them on the input tables
in a data directory.
"""
