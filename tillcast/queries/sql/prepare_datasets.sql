SELECT * FROM prepared_days
