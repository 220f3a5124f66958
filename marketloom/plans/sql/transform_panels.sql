-- uses: desk.panels, rounded_features
SELECT * FROM rounded_features
