@cells(trips) UNION ALL @cells(legs) UNION ALL @cells(payments) UNION ALL @cells(tickets)
