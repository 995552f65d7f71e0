SELECT * FROM {{csv_round_trip_news}}
