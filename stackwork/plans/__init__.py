"""Jobs of ``(spark, tables_dir)``, each reading the input tables and returning
one DataFrame, with reference SQL for the exactly stated ones beside them."""
