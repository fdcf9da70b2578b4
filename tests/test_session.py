import zipfile

from riskloom import session


def test_python_step_imports_the_package_on_workers(spark):
    from pyspark.sql import functions as F
    session.ship_library(spark)

    def version(it):
        import riskloom
        for pdf in it:
            yield pdf.assign(v=riskloom.__version__)
    got = spark.range(3).mapInPandas(version, "id long, v string").select(F.collect_set("v")).first()[0]
    assert got == [session.__version__]
