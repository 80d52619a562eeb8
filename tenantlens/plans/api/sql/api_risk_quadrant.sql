SELECT app_id, display_name, calls, rank() OVER (ORDER BY calls DESC) AS volume_rank, error_rate,
       if(calls > avg(calls) OVER (), 'busy', 'quiet')
           || if(20 * errors > calls, ', failing', ', healthy') AS quadrant
FROM {{api_measures_by_application}}
