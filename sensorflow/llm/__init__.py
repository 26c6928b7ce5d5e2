"""Text and embedding jobs that prepare a corpus for language-model training.

Each module holds one operator with a general interface, and a function of
``(spark, data_dir)`` that applies it to a whole landed table. Nothing else in
the library imports this subpackage.
"""
