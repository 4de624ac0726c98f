SELECT batch_year, batch_month, rule, checked_rows, failed_rows FROM (
  UNPIVOT (
    SELECT batch_year, batch_month, count(*) AS checked_rows,
      count(*) FILTER (WHERE NOT coalesce(pickup_locationId BETWEEN 1 AND 265, false)) AS pickup_location,
      count(*) FILTER (WHERE NOT coalesce(dropoff_locationId BETWEEN 1 AND 265, false)) AS dropoff_location,
      count(*) FILTER (WHERE NOT coalesce(payment_type BETWEEN 1 AND 5, false)) AS payment_type,
      count(*) FILTER (WHERE NOT coalesce(passenger_count BETWEEN 1 AND 6, false)) AS passenger_count,
      count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) AS trip_distance,
      count(*) FILTER (WHERE NOT coalesce(total_amount > 0, false)) AS total_amount,
      count(*) FILTER (WHERE NOT coalesce(fare_amount > 0, false)) AS fare_amount,
      count(*) FILTER (WHERE NOT coalesce(tip_amount >= 0, false)) AS tip_amount,
      count(*) FILTER (WHERE NOT coalesce(pickup_year BETWEEN 2023 AND 2024, false)) AS pickup_year,
      count(*) FILTER (WHERE NOT coalesce(pickup_month BETWEEN 1 AND 12, false)) AS pickup_month,
      count(*) FILTER (WHERE NOT coalesce(pickup_day BETWEEN 1 AND 31, false)) AS pickup_day,
      count(*) FILTER (WHERE NOT coalesce(pickup_hour BETWEEN 0 AND 23, false)) AS pickup_hour,
      count(*) FILTER (WHERE NOT coalesce(pickup_minute BETWEEN 0 AND 59, false)) AS pickup_minute,
      count(*) FILTER (WHERE NOT coalesce(trip_duration > 0, false)) AS trip_duration
    FROM conformed GROUP BY ALL
  ) ON pickup_location, dropoff_location, payment_type, passenger_count, trip_distance, total_amount,
       fare_amount, tip_amount, pickup_year, pickup_month, pickup_day, pickup_hour, pickup_minute, trip_duration
  INTO NAME rule VALUE failed_rows
) u
