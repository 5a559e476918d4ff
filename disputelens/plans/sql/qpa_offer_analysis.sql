SELECT specialty, @pricing_measures FROM current GROUP BY specialty
