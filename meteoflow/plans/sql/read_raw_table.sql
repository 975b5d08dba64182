SELECT district, "timestamp", sunrise, sunset, temp, feels_like, pressure, humidity, clouds, visibility, wind_speed, wind_deg, weather_main, weather_description, weather_id, dew_point FROM readings
