"""Short example checks on the service's tables, each demonstrating one library feature.

Use them to learn the library or as templates for your own checks. Each recipe is a
function ``(spark, data_dir) -> DataFrame``.
"""
