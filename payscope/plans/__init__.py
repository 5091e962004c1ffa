"""Named jobs ``(spark, root) -> DataFrame`` and the reference SQL that states their results."""
