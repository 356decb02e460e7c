-- uses: rainy_season_weather, season_spine
SELECT * FROM rainy_season_weather SEMI JOIN season_spine USING (lot_key)
