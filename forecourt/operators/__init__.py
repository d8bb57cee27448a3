"""DataFrame-to-DataFrame transformations that neither read from nor write to a warehouse.

Most are lazy. Those that iterate or reuse an intermediate result evaluate it eagerly and
materialize it in the cluster's shared directory.
"""
