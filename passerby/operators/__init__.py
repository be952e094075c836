"""DataFrame transformations.

Operators are independent of storage paths. Most are lazy; those that reuse an intermediate result materialise it in the session's shared folder.
"""
