SELECT name, lat, lon FROM places
