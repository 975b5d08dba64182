SELECT name,
       'https://api.wx-feed.invalid/2.5/weather?lat=' || CAST(lat AS VARCHAR) || '&lon=' || CAST(lon AS VARCHAR) || '&units=metric' AS url
FROM places WHERE lat IS NOT NULL AND lon IS NOT NULL
