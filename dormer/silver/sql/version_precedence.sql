-- The order in which a listing's raw rows compete to be kept.
load_timestamp DESC, property_type, country, city, neighborhood, surface_m2, num_rooms,
num_bathrooms, floor, year_built, price, listing_date, condition, heating_type, parking,
energy_rating
