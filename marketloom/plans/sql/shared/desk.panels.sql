SELECT * FROM desk_panels
