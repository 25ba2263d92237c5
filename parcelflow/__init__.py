"""parcelflow: property-sale record processing on Apache Spark.

The package turns weekly sale-record files and yearly ZIP archives into an
append-only sales target, stages it (deduplication, standardisation and
classification), builds calendar, location, council and property dimensions,
runs data-quality checks and answers market questions about prices, growth and
sales volume.  Every step is a DataFrame -> DataFrame or Column -> Column
function so that Catalyst plans the work; I/O sits at the edges in ``sources``.
"""

__all__ = ["schemas"]
