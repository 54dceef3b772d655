"""Text and vector operators for preparing training corpora.

Every operator takes and returns DataFrames and knows nothing about where tables lie;
``lakestar.llm.jobs`` applies each one to a folder of corpus tables.
"""
