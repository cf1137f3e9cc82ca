"""panelcast: monthly return forecasting on Spark.

The library turns an entity-by-month factor panel and macro series into a
labelled, rebalanced, standardized train/test panel; fits linear, robust,
penalized, partial-least-squares, forest and boosted models with Spark ML;
scores forecasts (its own or delivered by outside models) by out-of-sample R2
and by long/short portfolio curves and drawdowns; and ranks factors by their
importance across models.

Sub-packages:

- ``sources``   readers and writers (panel, macro series, columnar files,
                importance matrices, metric/curve/importance stores)
- ``functions`` column expressions (cleaning, dates, Huber transform)
- ``operators`` DataFrame-to-DataFrame steps (panel, forecasts, portfolio,
                metrics, importance, distributed ranking)
- ``models``    Spark ML estimators and the model registry
- ``plans``     end-to-end jobs
- ``llm``       preparing text corpora for language-model training
"""

__version__ = "0.1.0"
