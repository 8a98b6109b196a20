"""The jobs: each a function (spark, data_dir, **params) returning a DataFrame, with reference SQL beside some."""
