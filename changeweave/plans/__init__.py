"""Named jobs over a folder of log tables.

Every public function here takes ``(spark, data_dir, ...)`` where ``data_dir``
holds the log tables (``order_log``, ``contact_log``, ``address_log``,
``item_log``, ``producer_lines``, ``offset_commits``) and returns a DataFrame.
"""
